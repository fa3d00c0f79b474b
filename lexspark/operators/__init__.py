"""DataFrame -> DataFrame operators of the lexicon and classification work."""
