"""Structured Streaming jobs over request bodies and the voucher history."""
