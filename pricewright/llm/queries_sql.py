"""DuckDB reference SQL for two of the corpus queries, used to compute expected results in tests."""

EXACT_DUPLICATE_GROUPS = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""

# Covers only URLs that match a rule. The rest go to the classifier, which SQL cannot express.
RULED_URLS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id, regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
