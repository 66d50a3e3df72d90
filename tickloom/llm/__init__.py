"""Training corpus preparation, from crawled pages and documents to shuffled token shards.

Documents are rows with an integer `doc_id` and a `text` column. Operators read only the columns
they reference explicitly, so extra columns cannot cause name collisions. Nothing else in Tickloom
imports this package.
"""
