-- The streamed policyholders equal those of the batch merge.
-- Uses: policyholder_merge
SELECT policy_no, holder_name, policy_state, batch, loaded_at, overwrites FROM policyholder_merge
