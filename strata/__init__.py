"""strata: a layered (raw, cleaned, star-schema) sales warehouse built on Spark DataFrames.

CRM and ERP extracts are loaded into a raw layer, cleaned into a second layer and
combined into a star schema of customers, products and sales. Every step is a
DataFrame-to-DataFrame operator, so Catalyst plans each load as a whole.
"""

AS_OF = "2025-01-01 00:00:00"
