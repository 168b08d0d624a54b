"""Column functions: field splitting, validation predicates, tokenizers, decoders, UDFs."""
