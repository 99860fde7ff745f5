"""Industry lookup constants: Fama-French SIC ranges.

Bounds are inclusive SIC codes, listed by group in the standard order. The tables
are kept as text ranges and expanded into a SIC -> group lookup by Spark.
"""

from __future__ import annotations

# Fama-French 38-style groups 1-37: inclusive SIC ranges per group.
FF38_RANGES = {
    1: "100-999", 2: "1000-1299", 3: "1300-1399", 4: "1400-1499", 5: "1500-1799", 6: "2000-2099",
    7: "2100-2199", 8: "2200-2299", 9: "2300-2399", 10: "2400-2499", 11: "2500-2599", 12: "2600-2661",
    13: "2700-2799", 14: "2800-2899", 15: "2900-2999", 16: "3000-3099", 17: "3100-3199", 18: "3200-3299",
    19: "3300-3399", 20: "3400-3499", 21: "3500-3599", 22: "3600-3699", 23: "3700-3799", 24: "3800-3879",
    25: "3900-3999", 26: "4000-4799", 27: "4800-4829", 28: "4830-4899", 29: "4900-4949", 30: "4950-4959",
    31: "4960-4969", 32: "4970-4979", 33: "5000-5199", 34: "5200-5999", 35: "6000-6999", 36: "7000-8999",
    37: "9000-9999",
}

# Fama-French 49 industry groups: inclusive SIC ranges per group; the first listed match wins.
FF49_RANGES = {
    1: "100-299 700-799 910-919 2048",
    2: "2000-2046 2050-2063 2070-2079 2090-2092 2095 2098-2099",
    3: "2064-2068 2086-2087 2096-2097",
    4: "2080 2082-2085",
    5: "2100-2199",
    6: "920-999 3650-3652 3732 3930-3931 3940-3949",
    7: "7800-7833 7840-7841 7900 7910-7911 7920-7933 7940-7949 7980 7990-7999",
    8: "2700-2749 2770-2771 2780-2799",
    9: "2047 2391-2392 2510-2519 2590-2599 2840-2844 3160-3161 3170-3172 3190-3199 3229-3231 3260 3262-3263 "
       "3269 3630-3639 3750-3751 3800 3860-3861 3870-3873 3910-3911 3914-3915 3960-3962 3991 3995",
    10: "2300-2390 3020-3021 3100-3111 3130-3131 3140-3151 3963-3965",
    11: "8000-8099",
    12: "3693 3840-3851",
    13: "2830-2831 2833-2836",
    14: "2800-2829 2850-2879 2890-2899",
    15: "3031 3041 3050-3053 3060-3099",
    16: "2200-2284 2290-2295 2297-2299 2393-2395 2397-2399",
    17: "800-899 2400-2439 2450-2459 2490-2499 2660-2661 2950-2952 3200 3210-3211 3240-3241 3250-3259 3261 "
        "3264 3270-3275 3280-3281 3290-3293 3295-3299 3420-3433 3440-3442 3446 3448-3452 3490-3499 3996",
    18: "1500-1511 1520-1549 1600-1799",
    19: "3300 3310-3317 3320-3325 3330-3341 3350-3357 3360-3379 3390-3399",
    20: "3400 3443-3444 3460-3479",
    21: "3510-3536 3538 3540-3569 3580-3582 3585-3586 3589-3599",
    22: "3600 3610-3613 3620-3621 3623-3629 3640-3646 3648-3649 3660 3690-3692 3699",
    23: "2296 2396 3010-3011 3537 3647 3694 3700 3710-3711 3713-3716 3790-3792 3799",
    24: "3720-3721 3723-3725 3728-3729",
    25: "3730-3731 3740-3743",
    26: "3480-3489 3760-3769 3795",
    27: "1040-1049",
    28: "1000-1039 1050-1119 1400-1499",
    29: "1200-1299",
    30: "1300 1310-1339 1370-1382 1389 2900-2912 2990-2999",
    31: "4900 4910-4911 4920-4925 4930-4932 4939-4942",
    32: "4800 4810-4813 4820-4822 4830-4841 4880-4892 4899",
    33: "7020-7021 7030-7033 7200 7210-7212 7214-7217 7219-7221 7230-7231 7240-7241 7250-7251 7260-7299 7395 "
        "7500 7510-7515 7520-7549 7600 7620 7622-7623 7629-7631 7640-7641 7690-7699 8100-8499 8600-8699 "
        "8800-8899",
    34: "2750-2759 3993 4220-4229 7218 7300 7310-7342 7349-7353 7359-7369 7374 7376-7385 7389-7394 7396-7397 "
        "7399 7519 8700 8710-8713 8720-8721 8730-8734 8740-8748 8900-8911 8920-8999",
    35: "3570-3579 3680-3689 3695",
    36: "7370-7373 7375",
    37: "3622 3661-3666 3669-3679 3810 3812",
    38: "3811 3820-3827 3829-3839",
    39: "2520-2549 2600-2639 2670-2699 2760-2761 3950-3955",
    40: "2440-2449 2640-2659 3220-3221 3410-3412",
    41: "4000-4013 4040-4049 4100 4110-4121 4130-4131 4140-4142 4150-4151 4170-4173 4190-4200 4210-4219 "
        "4230-4231 4240-4249 4400-4700 4710-4712 4720-4749 4780 4782-4785 4789",
    42: "5000 5010-5015 5020-5023 5030-5060 5063-5065 5070-5078 5080-5088 5090-5094 5099-5100 5110-5113 "
        "5120-5122 5130-5172 5180-5182 5190-5199",
    43: "5200 5210-5231 5250-5251 5260-5261 5270-5271 5300 5310-5311 5320 5330-5331 5334 5340-5349 5390-5400 "
        "5410-5412 5420-5469 5490-5500 5510-5579 5590-5700 5710-5722 5730-5736 5750-5799 5900 5910-5912 "
        "5920-5932 5940-5990 5992-5995 5999",
    44: "5800-5829 5890-5899 7000 7010-7019 7040-7049 7213",
    45: "6000 6010-6036 6040-6062 6080-6082 6090-6100 6110-6113 6120-6179 6190-6199",
    46: "6300 6310-6331 6350-6351 6360-6361 6370-6379 6390-6411",
    47: "6500 6510 6512-6515 6517-6532 6540-6541 6550-6553 6590-6599 6610-6611",
    48: "6200-6299 6700 6710-6726 6730-6733 6740-6779 6790-6795 6798-6799",
    49: "4950-4961 4970-4971 4990-4991",
}


def range_rows(ranges: dict[int, str]) -> list[tuple[int, int, int, int]]:
    """(group, order, low, high) rows; `order` is the listing position, for first-match rules."""
    rows, order = [], 0
    for group, text in ranges.items():
        for part in text.split():
            lo, _, hi = part.partition("-")
            rows.append((group, order, int(lo), int(hi or lo)))
            order += 1
    return rows
