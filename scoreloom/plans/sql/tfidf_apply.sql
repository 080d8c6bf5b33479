-- The weight of every non-zero count of a usable test item.
SELECT id, feature, weight FROM tfidf WHERE split = 'test' AND n > 0
