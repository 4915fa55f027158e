"""Models trained with Spark ML on features built by DataFrame queries."""
