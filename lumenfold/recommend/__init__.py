"""User profiles and photo recommenders. Every function processes all users in a single batch job."""
