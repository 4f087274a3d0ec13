"""The star schema: seven conformed dimensions, five fact tables and the SCD Type 2 user history."""
