"""DataFrame building blocks of the vault and its reports."""
