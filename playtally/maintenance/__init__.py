"""Jobs that rewrite stored tables. Each job is idempotent and replaces its table atomically."""
