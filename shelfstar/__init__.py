"""shelfstar: a retail sales warehouse on Spark.

Lands raw grocery transactions, products and promotions in a bronze zone, cleans them into
typed silver tables, maintains a star schema (five dimensions with stable surrogate keys and a
hash-keyed sales fact) and answers questions about households, coupons, brands, promotions and
sales trends.
"""
