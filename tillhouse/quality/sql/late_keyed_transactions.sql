SELECT transaction_id, store_id, transaction_date, net_amount,
       quantile_disc(transaction_date, 0.5) OVER nearby - transaction_date AS days_late
FROM sales_transactions
WINDOW nearby AS (ORDER BY transaction_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
QUALIFY days_late >= 7
