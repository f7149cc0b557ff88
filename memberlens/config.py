"""Business codes of the shop's source systems, used as defaults by the operators."""

from __future__ import annotations

# Sex codes: 1 male, 2 female, -1 unknown.
SEX_CODES = (1, 2, -1)
# Sign-up channels: 1 iOS, 2 Android, 3 mini program, 4 official account, 5 mobile web.
CHANNEL_CODES = (1, 2, 3, 4, 5)
# Address id that marks an incomplete profile.
INCOMPLETE_ADDRESS = -1
# Order status of a completed order.
ORDER_COMPLETED = 2
# Coupon id of the first-order-free coupon.
FREE_COUPON_ID = 1
# Grant channels: 1 a top-up, 2 a granted coupon.
GRANT_TOPUP = 1
GRANT_GIVEN = 2
# Days a coupon stays valid after the day it was granted.
COUPON_LIFETIME_DAYS = 8
# Feedback codes: 1 spilled or damaged, 2 missing item, 3 wrong item, 4 complaint.
FEEDBACK_CODES = (1, 2, 3, 4)
# Text that the source systems store in place of a missing phone or open id.
NULL_TEXT = "null"
# Funnel stages read from app behavior, in funnel order.
BEHAVIOR_STAGES = ("present", "click", "add_cart")
# Largest audience a single export returns.
EXPORT_LIMIT = 1000
# The shop's "today" in its data set; job runners use it when no as_of is given.
SHOP_DAY = "2019-11-30"
