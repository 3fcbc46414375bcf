-- One live classifier per category and code: that with the lowest id.
-- Uses: live_classifiers
SELECT * FROM live_classifiers
QUALIFY row_number() OVER (PARTITION BY category, code ORDER BY classifier_id) = 1
