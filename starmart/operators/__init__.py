"""DataFrame building blocks: cleansing, dimensions, the fact, marts, reports, checks and audits."""
