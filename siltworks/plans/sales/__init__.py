"""The shop's daily sales report and the data quality audits that explain its discrepancies."""
