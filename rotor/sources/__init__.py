"""Readers and decoders: landed tables and raw broker, quote and listing payloads."""
