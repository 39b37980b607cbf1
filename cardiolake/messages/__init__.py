"""Decoding, validation and traffic audits for the message topic."""
