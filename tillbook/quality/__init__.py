"""Validation rules and data quality audits for sales and customers."""
