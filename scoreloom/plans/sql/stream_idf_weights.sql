-- The inverse document frequencies of the whole training table.
SELECT feature, n_rows, n_nonzero, idf FROM idfs WHERE split = 'train'
