"""DuckDB SQL stating what the closed-form feed checks return.

Each feed is a view named after its table.  Tests run these statements
against the same Parquet files and compare with the Spark jobs in
``quality``.
"""

from __future__ import annotations

from cartwheel.plans.quality import REQUIRED
from cartwheel.sources.feeds import FEED_KEYS, FEEDS


def _key_sql(feed: str) -> str:
    parts = []
    for k in FEED_KEYS[feed]:
        if k == "created_at":
            parts.append(f"coalesce(strftime({k}, '%Y-%m-%d %H:%M:%S'), '')")
        else:
            parts.append(f"coalesce(cast({k} as varchar), '')")
    return " || '|' || ".join(parts)


CHECK_NOT_NULL = "\nunion all\n".join(
    f"select '{feed}' as table_name, '{col}' as column_name, {_key_sql(feed)} as row_key, extracted_at "
    f"from {feed} where {col} is null"
    for feed in FEEDS
    for col in REQUIRED[feed]
)

CHECK_UNIQUE = "\nunion all\n".join(
    f"""select '{feed}' as table_name, extracted_at, {_key_sql(feed)} as row_key,
       count(*) as rows, count(distinct t) as distinct_rows
from (select *, {feed} as t from {feed}) s
where {' and '.join(f'{k} is not null' for k in FEED_KEYS[feed])}
group by extracted_at, {', '.join(FEED_KEYS[feed])}
having count(*) >= 2"""
    for feed in FEEDS
)

CHECK_RULE = f"""
select 'category_feed' as table_name, 'self_parent' as rule, {_key_sql('category_feed')} as row_key,
       extracted_at, parent_category_name as value
from category_feed where name = parent_category_name
union all
select 'product_feed', 'price_positive', {_key_sql('product_feed')}, extracted_at, cast(price as varchar)
from product_feed where price <= 0
union all
select 'promotion_feed', 'percent_range', {_key_sql('promotion_feed')}, extracted_at,
       cast(discount_percent as varchar)
from promotion_feed where discount_percent < 0 or discount_percent > 100
union all
select 'order_line_feed', 'quantity_positive', {_key_sql('order_line_feed')}, extracted_at,
       cast(quantity as varchar)
from order_line_feed where quantity <= 0
union all
select 'review_feed', 'rating_range', {_key_sql('review_feed')}, extracted_at, cast(rating as varchar)
from review_feed where rating < 1 or rating > 5
"""

DUPLICATE_FEED_ROWS = "\nunion all\n".join(
    f"""select '{feed}' as table_name, extracted_at, sum(n) as rows, count(*) as distinct_rows,
       sum(n) - count(*) as duplicate_rows
from (select t, extracted_at, count(*) as n from (select *, {feed} as t from {feed}) s group by t, extracted_at) g
group by extracted_at
having sum(n) > count(*)"""
    for feed in FEEDS
)

LATE_ORDER_LINES = """
with arrival as (
  select email, created_at, min(extracted_at) as order_extracted_at
  from order_feed where email is not null and created_at is not null
  group by email, created_at
)
select l.email, l.created_at, l.sku, l.extracted_at as line_extracted_at, a.order_extracted_at,
       cast(date_diff('month', a.order_extracted_at, l.extracted_at) as integer) as cuts_late
from order_line_feed l join arrival a on l.email = a.email and l.created_at = a.created_at
where l.extracted_at > a.order_extracted_at
"""

PRODUCT_SNAPSHOT_WINNERS = """
select extracted_at, sku, name, price, availability_status_name, rows_in_cut
from (
  select *,
         row_number() over (
           partition by extracted_at, sku
           order by coalesce(availability_status_name = 'In Stock', false) desc,
                    price desc nulls first,
                    name asc nulls first, category_name asc nulls first, brand_name asc nulls first,
                    description asc nulls first, availability_status_name asc nulls first) as rk,
         count(*) over (partition by extracted_at, sku) as rows_in_cut
  from product_feed where sku is not null
) w
where rk = 1
"""
