"""LLM training data preparation: filtering, selection, formatting, encoding, packing and sealing.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it preserves input
columns, overwrites those with the same name as an output column, treats null text as empty, processes
duplicate rows independently, and returns an empty DataFrame for empty input.
"""
