"""Prepare language model training data from a document corpus.

Most operators take a DataFrame with ``doc_id`` and ``text``; ``jobs`` applies them to the tables in a data directory.

    archive       ``warc``
    explore       ``clustering``, ``collocations``
    filter        ``line_quality``, ``rule_ledger``
    deduplicate   ``simhash``, ``spot_signatures``, ``passages``
    sanitize      ``sanitizing``
    assemble      ``mixing``, ``packing``, ``token_store``, ``sharding``

Unless documented otherwise, operators treat null text as empty, return an empty result for empty input, and pass
additional input columns through. An output column replaces any input column of the same name.
"""
