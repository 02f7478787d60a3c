"""Readers and writers for source files, the layered warehouse and external stores."""
