"""Stored responses to the health checks that jobs run against their upstream services."""
