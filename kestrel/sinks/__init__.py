"""Writers: text lines, compressed text and SequenceFiles."""
