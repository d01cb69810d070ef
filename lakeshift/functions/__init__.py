"""Scalar column functions: time, columns, encryption and JSON payloads."""
