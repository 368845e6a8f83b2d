"""calendarium: a Spark batch and streaming warehouse for dirty holiday calendars.

Calendar lines arrive as CSV files from several senders.  The package lands
them in a raw zone, cleans them (null tokens, required columns, defaults,
keep-first deduplication, strict dates, boolean coercion, Python-style title
case), derives calendar attributes, builds a monthly summary, loads both
tables into the Spark catalog and answers count and top-k reports, together
with data-quality audits.  Every transformation is a lazy DataFrame function
built from Spark's own column expressions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
