-- The current version of every classifier.
SELECT * FROM classifiers WHERE remove_date = DATE '2200-01-01' AND is_last = 1
