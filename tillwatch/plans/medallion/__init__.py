"""The batch layers: raw bronze tables, validated silver tables and published gold tables."""
