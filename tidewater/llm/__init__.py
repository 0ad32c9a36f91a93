"""Operators for preparing text corpora for language-model training: mixing, de-duplication,
sharding, personal-data search, scoring, language identification, URL filters, fingerprints and
subword encoding. Each module holds one operator with its own general interface, and the report
function that applies it to a whole ``documents`` or ``pages`` table."""
