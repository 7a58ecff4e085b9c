"""Graph analytics on trip steps, places, accounts and co-travellers."""
