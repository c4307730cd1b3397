"""Visitor behaviour analytics: funnels, journeys, carts and activity."""
