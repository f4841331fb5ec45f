"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own interface (texts, spans, files);
:mod:`tallgrass.llm.queries` applies them to a folder of tables.
"""
