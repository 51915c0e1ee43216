"""Multi-step loads, reports and storage built from the operators."""
