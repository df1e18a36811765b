"""DuckDB reference queries for the rating outputs that can be verified exactly."""

_RATED_DAYS = """
SELECT product_id, price_date, rating FROM extras
WHERE product_id IS NOT NULL AND price_date IS NOT NULL AND rating IN ('A+', 'A', 'A-', 'B+')
QUALIFY row_number() OVER (
    PARTITION BY product_id, price_date
    ORDER BY loaded_at DESC, list_position(['A+', 'A', 'A-', 'B+'], rating) DESC) = 1
"""

RATING_TRANSITIONS = f"""
SELECT from_rating, to_rating, count(*) AS transition_count,
       count(DISTINCT product_id) AS product_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS share
FROM (SELECT product_id, rating AS from_rating,
             lead(rating) OVER (PARTITION BY product_id ORDER BY price_date) AS to_rating
      FROM ({_RATED_DAYS}))
WHERE to_rating IS NOT NULL GROUP BY from_rating, to_rating
"""

KNOWN_RATINGS = f"""
SELECT product_id, arg_max(rating, price_date) AS known_rating
FROM (SELECT product_id FROM products INTERSECT SELECT product_id FROM extras)
LEFT JOIN ({_RATED_DAYS}) USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""
