"""Named jobs: each reads the stored tables under a data root and returns one
result DataFrame.  Signature: ``(spark, root) -> DataFrame``."""
