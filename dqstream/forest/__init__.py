"""Table-based training, storage and scoring of Isolation Forests (Liu, Ting and Zhou, 2008)."""
