"""The star schema: calendar and SKU dimensions, plus order line and order fact tables."""
