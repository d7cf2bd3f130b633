"""The 22 standard reports.

Each report takes a session, a warehouse and keyword parameters, and returns a sorted DataFrame. The `.sql` file of
the same name is its reference query for the default parameters.

All reports share these rules. String matching is exact. Predicates on null do not match, sums ignore nulls, and nulls
sort last. Rows with no join match are dropped. Duplicate order lines and offers are all counted, while the keys of
the other six tables are assumed to be unique.
"""

from tallydock.reports import customers, fulfilment, markets, revenue, sourcing

REPORTS = {
    1: revenue.pricing_summary,
    2: sourcing.minimum_cost_supplier,
    3: fulfilment.shipping_priority,
    4: fulfilment.order_priority_check,
    5: markets.local_supplier_volume,
    6: revenue.revenue_change,
    7: markets.volume_shipping,
    8: markets.national_market_share,
    9: markets.product_profit,
    10: customers.returned_items,
    11: sourcing.important_stock,
    12: fulfilment.shipping_modes,
    13: customers.customer_distribution,
    14: revenue.promotion_effect,
    15: sourcing.top_supplier,
    16: sourcing.supplier_relationship,
    17: revenue.small_quantity_revenue,
    18: customers.large_volume_customers,
    19: revenue.discounted_revenue,
    20: sourcing.potential_promotion,
    21: fulfilment.suppliers_kept_waiting,
    22: customers.sales_opportunity,
}
