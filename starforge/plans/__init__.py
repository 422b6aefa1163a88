"""End-to-end loads and analyses built from the operators."""
