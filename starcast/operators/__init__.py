"""DataFrame transformations for the recommender.

Unless stated otherwise, ``ratings`` has ``seq``, ``user_id``, ``business_id`` and ``stars`` and has been filtered by
``ratings.filter_valid_ratings``. ``pairs`` has the two id columns and may contain duplicates or nulls.
"""
