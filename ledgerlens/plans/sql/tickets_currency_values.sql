SELECT currency_code AS currencies, count(*) AS count
FROM ticket_orders GROUP BY currency_code
