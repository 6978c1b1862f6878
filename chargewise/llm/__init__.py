"""Operators that turn a raw text corpus into training data: quality rules, removal of
repeated lines, passages and near-copies, language identification, license scans,
tokenization, packing, sharding, and exact vector search."""
