-- Reads `monthly(scope, month, net, ...)`.
compared AS (
    SELECT *, (lag(net) OVER w)::DOUBLE AS previous_month_revenue,
           (net::DOUBLE - previous_month_revenue) / nullif(previous_month_revenue, 0) * 100 AS mom_revenue_pct,
           (lag(net, 12) OVER w)::DOUBLE AS prior_year_revenue,
           (net::DOUBLE - prior_year_revenue) / nullif(prior_year_revenue, 0) * 100 AS yoy_revenue_pct
    FROM monthly WINDOW w AS (PARTITION BY scope ORDER BY month)
)
