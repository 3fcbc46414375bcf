-- The typed movements, without repeats and without those that an earlier file brought.
-- Uses: accepted_receipt_lines
SELECT * EXCLUDE (is_repeat, is_seen) FROM accepted_receipt_lines WHERE NOT is_repeat AND NOT is_seen
