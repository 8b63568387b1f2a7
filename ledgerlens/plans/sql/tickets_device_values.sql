SELECT device_type_canonical AS device_types, count(*) AS count
FROM ticket_orders GROUP BY device_type_canonical
