WITH running AS (
    SELECT *, sum(return_quantity) OVER (PARTITION BY item_id ORDER BY return_date, return_id) AS so_far
    FROM product_returns
)
SELECT * FROM (
    SELECT return_id,
           unnest(CASE WHEN t.transaction_id IS NULL THEN ['unknown_sale'] ELSE [
               CASE WHEN r.transaction_id != i.transaction_id THEN 'wrong_transaction' END,
               CASE WHEN r.product_id != i.product_id THEN 'wrong_product' END,
               CASE WHEN r.customer_id != t.customer_id THEN 'wrong_customer' END,
               CASE WHEN return_date < transaction_date THEN 'before_sale' END,
               CASE WHEN so_far > quantity THEN 'over_returned' END,
               CASE WHEN refund_amount > return_quantity * unit_price THEN 'over_refunded' END
           ] END) AS problem,
           r.item_id, refund_amount
    FROM running r
    LEFT JOIN sales_items i ON i.item_id = r.item_id
    LEFT JOIN sales_transactions t ON t.transaction_id = i.transaction_id
) WHERE problem IS NOT NULL
