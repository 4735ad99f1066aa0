"""The data model: table schemas and business rules."""
