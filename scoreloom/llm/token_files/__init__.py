"""Store a corpus as compressed token ids in binary files. See ``dataset`` to read and write it."""
