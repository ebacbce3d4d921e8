"""DuckDB reference SQL for the text queries that have an exact SQL equivalent."""

_FOLDED_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

EXACT_DUPLICATE_GROUPS = f"""
WITH folded AS (SELECT doc_id, {_FOLDED_TEXT} AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""
