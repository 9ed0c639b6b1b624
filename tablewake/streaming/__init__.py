"""Structured Streaming versions of the workflows. Each resumes from its checkpoint on restart."""
