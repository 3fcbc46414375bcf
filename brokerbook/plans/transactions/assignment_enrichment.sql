-- Every assignment with its broker.
-- Uses: txn_assignments named_brokers
SELECT a.txn_id, a.set_no, a.position_name, a.broker_share,
       b.position_id, b.host_id, b.channel, b.territory, b.business_unit
FROM txn_assignments a LEFT JOIN named_brokers b ON b.position_name = a.position_name
