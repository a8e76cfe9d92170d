"""End-to-end batch jobs chaining the operators."""
