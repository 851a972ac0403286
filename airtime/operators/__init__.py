"""DataFrame -> DataFrame operators over all tenants at once."""
