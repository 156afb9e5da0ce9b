"""Corpus preparation for language-model training: sharding, search, deduplication, privacy,
secrets, quality, mixing, licences and decontamination, each as Spark jobs over documents."""
