"""Change data capture (CDC) feed of inserts, updates and deletes to the contract table."""
