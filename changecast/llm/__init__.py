"""Operators that prepare text for training language models: each module holds one job and its operator."""
