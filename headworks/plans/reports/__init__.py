"""Dashboard tables and analyses.

Facts are aggregated before dimension joins to avoid skew: a city with most of the rows is joined as a single row.
Unless noted otherwise, reports keep rows for unmatched cities and wards, with null dimension attributes.
"""
