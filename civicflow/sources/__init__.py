"""Readers and decoders: tables, JSON, protocol buffers, framed lines, PNG files, streams."""
