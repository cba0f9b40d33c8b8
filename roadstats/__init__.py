"""Road-traffic analytics on Apache Spark: cleaning, warehouse tables, reports and streams."""
