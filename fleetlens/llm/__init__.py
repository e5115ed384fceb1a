"""Jobs that turn a document corpus into training data.

Each module holds one operator with a general interface; ``queries`` applies the
operators to a folder of tables.
"""
