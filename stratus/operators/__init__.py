"""DataFrame -> DataFrame operators: normalisation, keyed upserts, the lake,
responses and topic messages. Each works on batch and streaming frames
unless its docstring says it needs a batch."""
