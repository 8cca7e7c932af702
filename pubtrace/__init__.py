"""pubtrace: Spark jobs that track whether registered clinical trials publish results, and how fast."""
