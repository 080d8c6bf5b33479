-- The idf and weight of every non-zero count of a usable training item.
SELECT id, feature, idf, weight FROM tfidf WHERE split = 'train' AND n > 0
