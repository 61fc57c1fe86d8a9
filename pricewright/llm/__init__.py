"""Operators that turn a raw text corpus into training data for language models.

They cover cleaning (`html_extraction`, `url_filter`, `toxicity`, `licenses`), deduplication and
benchmark removal (`exact_dedup`, `near_dedup`, `decontamination`), source mixing (`mixing`), and
writing and counting token IDs (`token_store`, `token_counts`). Nothing else in the library depends
on them.
"""
