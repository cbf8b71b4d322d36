"""Preparing large text corpora for language-model training.

Each module holds one operator with its general interface and the job that applies it to a folder
of corpus tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``labels`` (doc_id, quality, toxic).

- ``line_quality``: line-first cleaning and document quality figures.
- ``url_rules``: allow and block rules for page addresses.
- ``simhash``: near-duplicate groups of 64-bit text fingerprints.
- ``overlap``: benchmark passages found in documents.
- ``passages``: removal of passages that an earlier document already holds.
- ``identifiers``: e-mail, IP, card and phone numbers, disguised ones included.
- ``main_text``: the article of a web page.
- ``mixing``: document rates that bring a corpus to target domain weights.
- ``minhash``: near-duplicate groups of documents with mostly the same word shingles.
- ``whitening``: whitened components of embeddings.
- ``alignment``: how the tokens of two vocabularies line up.
- ``token_counts`` and ``token_records``: token lengths, and token ids in binary record files.
"""
